"""Operators that prepare a text corpus for training language models.

Documents are rows with an integer ``doc_id`` and a ``text``. Unless documented otherwise:

* null text is treated as empty, and text is never truncated;
* rows with a null ``doc_id`` are dropped;
* rows are deduplicated by ``doc_id``, keeping the lexicographically greatest text;
* documents are ordered by ``doc_id``, and ties are broken in favour of the smaller one;
* other columns are ignored regardless of their names, and empty input produces empty output;
* spans are zero-based, end-exclusive code point offsets.

Operators run their Spark jobs eagerly and checkpoint intermediate tables under
``spark.checkpoint.dir``, so losing an executor only requires retrying its running tasks.
"""
