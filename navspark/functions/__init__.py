"""Column expressions used by the pipeline: text cleaning and exact decimals."""
