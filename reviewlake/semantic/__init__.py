"""The semantic layer: named dimensions and metrics, and the requests that use them."""
