"""CSV and ARFF: files stored as lines in a table, real files and folders, and the ordered scans behind them."""
