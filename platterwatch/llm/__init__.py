"""Operators that turn raw text and web pages into training data for language models.

Documents are DataFrames with ``doc_id`` and ``text`` columns. The following rules apply to every
operator; see each operator's docstring for its specific behaviour:

- Null text is treated as empty, and malformed UTF-8 as U+FFFD.
- Texts are processed whole, so a task's memory use is proportional to its longest text.
- IDs may be null or duplicated, and empty input produces empty output.
- Operators that return input rows preserve all their columns, regardless of name. An output column
  overwrites an input column of the same name.
- Intermediate tables go to ``spark.checkpoint.dir``, so losing an executor only reruns its tasks.
"""
