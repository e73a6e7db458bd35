"""Prepare text in the lake for language model training: deduplication, filtering, formatting and mixing.

Nothing else in lakeweir depends on this package. Its operators take documents as a DataFrame with an
integer ``doc_id`` column and a ``text`` column, and handle edge cases consistently:

* Null text is treated as empty, and an empty input produces an empty result.
* Other columns pass through, unless an output column of the same name replaces them.
* Rows that share a ``doc_id`` are one document: they do not count as duplicates, and all get the same result.
* Rows with a null ``doc_id`` are kept and never compared with other rows.

Intermediate tables are written to ``spark.checkpoint.dir``, so at most one step is recomputed if an executor is lost.
"""
