"""Generic DataFrame operators, independent of flight data: column names are always arguments."""
