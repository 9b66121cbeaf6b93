"""Column expressions: transcript text helpers, labellers, scores and exact rounding."""
