"""Analytics on query ledgers, which log the outcomes of queries sent to remote systems."""
