"""Column expressions: every helper returns a native Spark ``Column``.

These are the per-value rules (code forms, dates, casts, redaction) written
as built-in expressions so they stay inside whole-stage code generation.
"""
