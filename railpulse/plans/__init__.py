"""Jobs: each reads its input tables from a data folder, builds one plan from
the operators and returns the result DataFrame. Report parameters (report
date, window, period) are keyword arguments with published defaults."""
