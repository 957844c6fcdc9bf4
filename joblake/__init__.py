"""joblake: a Spark job-postings pipeline.

Pages and landed JSON batches become a raw offer table, which is refined into
silver and gold tables and answered with labour-market reports. Everything is a
DataFrame plan; see the README for the module map.
"""

__version__ = "0.1.0"
