"""scrubline: clean messy order tables and summarise them with Spark.

Chainable DataFrame operators (keep-first dedup, text standardisation,
strict date parsing, missing-value fills, interquartile outlier filters,
all-or-nothing casts, derived calendar and money columns), an audited
cleaning session, data-quality profiles, sales reports, landing checks,
CSV scanning and export, seeded fault injection, approximate statistics,
streaming jobs and small learned models, all built on Spark's own
DataFrame functions.
"""

__version__ = "0.1.0"
