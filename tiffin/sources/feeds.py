"""Raw CSV landing feeds: split lines into fields, validate them against the declared types,
load the typed tables, and set aside what cannot be loaded.

A feed row is one line of a landed file (``feed_file``, ``line_no``, ``received_at``, ``line``).
Line 1 of each file is its header; a line that is empty after removing one trailing carriage
return carries no data.  Fields are comma-separated and may be enclosed in double quotes, inside
which commas are literal and a doubled quote stands for one quote.  An empty field is NULL; other
text is kept exactly as written.

Everything runs as JVM expressions (regular-expression split, ``transform``, ``try_cast``), so
parsing stays inside whole-stage code generation and never leaves the executors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tiffin.functions.exprs import utc_date

# A comma followed by an even number of quotes up to the end of the line separates fields.
_FIELD_SPLIT = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'
_QUOTED = r'^"(.*)"$'


@dataclass(frozen=True)
class FieldRule:
    """The declared type of one CSV column and how to judge and convert its text."""

    name: str
    kind: str  # "bigint", "int", "date", "decimal" or "text"
    required: bool = False
    precision: int = 0
    scale: int = 0
    max_length: int | None = None

    def breaks(self, raw: Column) -> Column:
        """True when the field's text cannot be stored in the column (NULL only if required)."""
        if self.kind in ("bigint", "int"):
            target = "bigint" if self.kind == "bigint" else "int"
            bad = ~raw.rlike(r"^-?[0-9]+$") | raw.try_cast(target).isNull()
        elif self.kind == "date":
            bad = ~raw.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$") | F.try_to_date(raw, "yyyy-MM-dd").isNull()
        elif self.kind == "decimal":
            whole = self.precision - self.scale
            frac = rf"(\.[0-9]{{1,{self.scale}}})?" if self.scale else ""
            bad = ~raw.rlike(rf"^-?[0-9]{{1,{whole}}}{frac}$")
        elif self.kind == "text":
            bad = F.char_length(raw) > F.lit(self.max_length)
        else:
            raise ValueError(f"unknown field kind {self.kind}")
        return F.when(raw.isNull(), F.lit(self.required)).otherwise(bad)

    def typed(self, raw: Column) -> Column:
        if self.kind == "bigint":
            return raw.try_cast(T.LongType())
        if self.kind == "int":
            return raw.try_cast(T.IntegerType())
        if self.kind == "date":
            return F.try_to_date(raw, "yyyy-MM-dd")
        if self.kind == "decimal":
            return raw.try_cast(T.DecimalType(self.precision, self.scale))
        return raw


ORDER_RULES = (
    FieldRule("order_id", "bigint", required=True),
    FieldRule("customer_id", "bigint"),
    FieldRule("restaurant_name", "text", max_length=100),
    FieldRule("order_date", "date"),
    FieldRule("order_value", "decimal", precision=8, scale=2),
    FieldRule("delivery_time_mins", "int"),
    FieldRule("rating", "decimal", precision=2, scale=1),
    FieldRule("cuisine_type", "text", max_length=50),
    FieldRule("order_status", "text", max_length=20),
)

CUSTOMER_RULES = (
    FieldRule("customer_id", "bigint", required=True),
    FieldRule("username", "text", max_length=50),
    FieldRule("email", "text", max_length=100),
    FieldRule("city_area", "text", max_length=50),
    FieldRule("registration_date", "date"),
)

RESTAURANT_RULES = (
    FieldRule("restaurant_id", "bigint", required=True),
    FieldRule("restaurant_name", "text", max_length=100),
    FieldRule("area", "text", max_length=50),
    FieldRule("cuisine_type", "text", max_length=50),
    FieldRule("avg_rating", "decimal", precision=3, scale=1),
)

# Name of each loaded table as reported in the quarantine, by feed.
SOURCE_ORDERS = "orders"
SOURCE_CUSTOMERS = "customers"
SOURCE_RESTAURANTS = "restaurants"

ARRIVAL_ORDER = ("received_at", "feed_file", "line_no")


def split_fields(body: Column) -> Column:
    """Split one CSV line (without line terminator) into its fields: NULL for empty fields,
    quotes removed and doubled quotes undone for quoted ones."""
    parts = F.split(body, _FIELD_SPLIT, -1)

    def unquote(f: Column) -> Column:
        inner = F.regexp_replace(F.regexp_extract(f, _QUOTED, 1), '""', '"')
        text = F.when(f.rlike(_QUOTED), inner).otherwise(f)
        return F.nullif(text, F.lit(""))

    return F.transform(parts, unquote)


def data_lines(lines: DataFrame) -> DataFrame:
    """Feed rows that carry data: not a header, not empty.  Adds ``body``, the line without
    one trailing carriage return."""
    body = F.regexp_replace(F.col("line"), "\r$", "")
    return (
        lines.where(F.col("line_no") > 1)
        .withColumn("body", body)
        .where(F.col("body") != "")
    )


def parse_lines(lines: DataFrame, rules: tuple[FieldRule, ...]) -> DataFrame:
    """Judge every data line of a feed.

    Returns the feed columns, ``body``, ``n_fields``, ``reason`` (NULL when the line can be
    loaded, else ``field_count`` or the first column in header order that breaks its rule) and
    one typed column per rule.
    """
    # The split sits behind a one-element explode: the optimizer cannot push the validity
    # filters below a generator, so each line is split once instead of once per reference.
    rows = data_lines(lines).select(
        "*", F.explode(F.array(split_fields(F.col("body")))).alias("_fields")
    )
    n = F.size("_fields")
    reason = F.when(n != len(rules), F.lit("field_count"))
    raws = [F.get(F.col("_fields"), i) for i in range(len(rules))]
    for rule, raw in zip(rules, raws):
        reason = reason.when(rule.breaks(raw), F.lit(rule.name))
    reason = reason.otherwise(F.lit(None).cast("string"))
    typed = [rule.typed(raw).alias(rule.name) for rule, raw in zip(rules, raws)]
    return rows.select(
        "feed_file",
        "line_no",
        "received_at",
        "body",
        n.alias("n_fields"),
        reason.alias("reason"),
        *typed,
    )


def valid_rows(parsed: DataFrame, rules: tuple[FieldRule, ...]) -> DataFrame:
    """Lines that can be loaded, with their arrival keys and typed columns."""
    return parsed.where(F.col("reason").isNull()).select(
        *ARRIVAL_ORDER, *[r.name for r in rules]
    )


def pick_line_per_key(
    valid: DataFrame, key: str, columns: list[str], latest: bool = False
) -> DataFrame:
    """One row per ``key``: the first (or, with ``latest``, the last) valid line by
    ``received_at``, then ``feed_file``, then ``line_no``.

    A plain aggregation of a struct, so map-side partial aggregation keeps a hot key cheap.
    """
    packed = F.struct(*[F.col(c) for c in ARRIVAL_ORDER], F.struct(*columns).alias("row"))
    agg = F.max(packed) if latest else F.min(packed)
    return valid.groupBy(key).agg(agg.alias("_pick")).select("_pick.row.*")


def _load(lines: DataFrame, rules: tuple[FieldRule, ...]) -> DataFrame:
    return load_from(parse_lines(lines, rules), rules)


def load_from(parsed: DataFrame, rules: tuple[FieldRule, ...]) -> DataFrame:
    """Typed rows of parsed lines: the first valid line of each key, the first column."""
    columns = [r.name for r in rules]
    return pick_line_per_key(valid_rows(parsed, rules), rules[0].name, columns)


def load_order_feed(lines: DataFrame) -> DataFrame:
    """Typed orders from raw order lines: one row per ``order_id``, its first valid line."""
    return _load(lines, ORDER_RULES)


def load_customer_feed(lines: DataFrame) -> DataFrame:
    """Typed customers from raw customer lines: one row per ``customer_id``, first valid line."""
    return _load(lines, CUSTOMER_RULES)


def load_restaurant_feed(lines: DataFrame) -> DataFrame:
    """Typed restaurants from raw restaurant lines: one row per ``restaurant_id``, first valid
    line."""
    return _load(lines, RESTAURANT_RULES)


def rejected_lines(lines: DataFrame, rules: tuple[FieldRule, ...], source: str) -> DataFrame:
    """Data lines of one feed that cannot be loaded, with the first reason."""
    return rejected_from(parse_lines(lines, rules), source)


def rejected_from(parsed: DataFrame, source: str) -> DataFrame:
    """Rejected lines of parsed ones."""
    return parsed.where(F.col("reason").isNotNull()).select(
        F.lit(source).alias("source_table"),
        "feed_file",
        "line_no",
        F.col("body").alias("line"),
        "reason",
    )


def quarantine_bad_feed_lines(
    order_lines: DataFrame, customer_lines: DataFrame, restaurant_lines: DataFrame
) -> DataFrame:
    """Every raw line of the three feeds that cannot be loaded, with the first reason it fails.

    Lines that only repeat an already loaded key are valid and not listed.
    """
    return (
        rejected_lines(order_lines, ORDER_RULES, SOURCE_ORDERS)
        .unionByName(rejected_lines(customer_lines, CUSTOMER_RULES, SOURCE_CUSTOMERS))
        .unionByName(rejected_lines(restaurant_lines, RESTAURANT_RULES, SOURCE_RESTAURANTS))
    )


def column_type_violations(order_lines: DataFrame) -> DataFrame:
    """Per column of the order feed, how many lines hold a value its declared type rejects.

    Only lines with the right number of fields are judged; a line counts once per column it
    breaks.  All columns are reported, zero or not, from one pass over the lines.
    """
    rows = data_lines(order_lines).withColumn("_fields", split_fields(F.col("body")))
    rows = rows.where(F.size("_fields") == len(ORDER_RULES))
    counts = rows.agg(
        *[
            F.count_if(rule.breaks(F.get(F.col("_fields"), i))).alias(rule.name)
            for i, rule in enumerate(ORDER_RULES)
        ]
    )
    return counts.unpivot(
        [], [r.name for r in ORDER_RULES], "column_name", "violations"
    ).select("column_name", F.col("violations").cast("bigint"))


def feed_arrival_lateness(order_lines: DataFrame, late_after_days: int = 2) -> DataFrame:
    """Per order landing file: data lines, valid lines, valid lines that arrived late, and the
    worst lateness.

    Lateness is the days from ``order_date`` to the UTC date the file arrived.  Repeated lines
    are counted as they landed.
    """
    parsed = parse_lines(order_lines, ORDER_RULES)
    valid = F.col("reason").isNull()
    lateness = F.when(valid, F.datediff(utc_date(F.col("received_at")), F.col("order_date")))
    return (
        parsed.withColumn("_lateness", lateness)
        .groupBy("feed_file")
        .agg(
            F.count("*").alias("data_lines"),
            F.count_if(valid).alias("valid_lines"),
            F.count_if(F.col("_lateness") > late_after_days).alias("late_lines"),
            F.max("_lateness").cast("int").alias("max_lateness_days"),
        )
    )
