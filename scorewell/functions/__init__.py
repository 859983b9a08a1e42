"""Column expressions: cleaning, the derived features and the tree-ensemble compiler."""
