"""Models trained on the consolidated totals. Features are built with DataFrames and models are fitted with MLlib."""
