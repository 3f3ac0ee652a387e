"""Analytics over a table of responses from a REST query endpoint."""
