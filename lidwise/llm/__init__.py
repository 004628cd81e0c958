"""Operators that prepare a text corpus for training language models.

A corpus is a DataFrame with ``doc_id``, ``text`` and any additional columns. Unless documented
otherwise, operators handle edge cases as follows:

- A null text is treated as empty. Long texts are never truncated.
- Ids may be null or duplicated. Each input row produces one output row.
- Other columns pass through, but an output column overwrites an input column of the same name.
- An empty corpus produces an empty result with the usual schema.

The conversation and vector operators document their own behaviour.

Some operators scan the corpus more than once, so the input must be deterministic.
"""
