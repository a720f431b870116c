"""Models trained on the input feeds to prioritise which bins to count and when."""
