"""DataFrame operators: each takes a DataFrame and column names and returns
a DataFrame, or fits a statistic that a later operator applies as a literal."""
