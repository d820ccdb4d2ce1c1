"""The analyses: DataFrame-to-DataFrame operators over orders, customers and restaurants."""
