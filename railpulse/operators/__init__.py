"""Report operators: the movement fact, punctuality marts, dashboard figures,
data-quality checks and table audits. Each is a function from DataFrames to a
DataFrame that stays lazy until the caller acts on it."""
