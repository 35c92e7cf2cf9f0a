"""DataFrame -> DataFrame operators that add calendar columns or list calendar days."""
