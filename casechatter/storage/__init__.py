"""Storage layer: catalog tables, the shared scratch folder and external databases."""
