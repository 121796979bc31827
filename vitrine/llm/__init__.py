"""Training-data preparation: fingerprints, deduplication, language, privacy, tokens, shards.

Each module holds one operator with a general interface; ``queries`` holds one
ready-to-run job per operator, taking (spark, data folder).
"""
