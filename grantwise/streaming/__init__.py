"""The command feed read as a stream."""
