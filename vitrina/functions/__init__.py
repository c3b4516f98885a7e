"""Column-expression helpers shared by the jobs: text folding, ratios, periods and ranking."""
