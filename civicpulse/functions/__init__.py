"""Column expressions: text normalisation, id and date helpers, label mapping."""
