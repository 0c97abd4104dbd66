"""Training-data preparation: operators over documents, web captures and embeddings.

Each module holds one operator with its general interface; ``queries`` holds
the ready-to-run forms taking ``(spark, source)``.
"""
