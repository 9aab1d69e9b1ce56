"""Medallion layers: bronze (raw), silver (typed and validated), gold (labels and features)."""
