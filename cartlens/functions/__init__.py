"""Column expressions shared by the operators: line splitting, month keys,
date validation, item cleaning and report rendering."""
