"""Data preparation: cleaning, outlet zoning, labelled weekly panels and the temporal holdout."""
