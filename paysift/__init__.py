"""paysift: payment behaviour analytics on Spark.

Cleans raw payment events, derives behavioural features from each user's and
each country's history, scores events with weighted rules, turns scores into
verdicts, measures verdicts against labels in money terms, tunes decision
thresholds and maintains the stored transaction tables. Batch jobs and the
Structured Streaming job share the same Column expressions.
"""

__all__ = ["config"]
