"""Operators that prepare documents, embeddings and page addresses for
training language models.

Each module holds one operator and a function of ``(spark, root)`` that applies
it to a whole table kept as ``<root>/<table>.parquet``:

``licenses``      licence notices recognised from their sentences
``simhash``       near-duplicate documents by 64-bit fingerprints
``packing``       documents packed into fixed-length token sequences
``toxicity``      toxicity scores from the nearest labelled examples
``urls``          page addresses judged by rules and a small classifier
``language``      language of a text from word and character statistics
``neighbours``    approximate nearest vectors along space-filling curves
``disclosure``    personal data and the terms that give it away
``covertree``     near-duplicate vectors by a cover tree
``mixing``        sources mixed to target weights
``quality``       quality scores from a linear classifier on words
``centroids``     vectors grouped around centroids in exact integers
``conversations`` faults of conversations and their cheapest repair
"""
