"""Jobs that read a table folder and chain operators into results and written reports."""
