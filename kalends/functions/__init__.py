"""Column expressions: date attributes, holiday rules, code normalisation."""
