"""Operators that prepare text corpora for training language models.

De-duplication, decontamination, scoring, personal data, tokenisation, nearest
vectors and shuffled sharding.  Each module offers one operator over a DataFrame;
its last function runs that operator on the ``documents`` (or ``embeddings``) table
of a folder.  Texts are read whole, and every step is a Spark job whose tasks hold a
few megabytes of text at a time.
"""
