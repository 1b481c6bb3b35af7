"""eventlake: a Spark-native lake and analytics for a global news-event feed.

Raw feed archives (events, mentions, knowledge graph) and their code lists are
parsed, validated and stored as a Parquet lake partitioned by publish day,
exposed as catalog tables, and modelled into a labelled events summary and a
mentions view, either as a batch backfill or as 15-minute streaming updates.
"""

__version__ = "0.1.0"
