"""I/O for input tables, warehouse tables, files, databases and the market data provider."""
