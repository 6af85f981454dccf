"""Operators that turn a raw text corpus into training data for a language model.

All operators take a DataFrame with an integer `doc_id` and a `text` column, and handle edge cases consistently:

- Null text is treated as empty, and long text is never truncated.
- A document's composite key is its id and its text. Rows that match on both get the same
  result; rows that only share an id are each evaluated on their own text.
- Other columns pass through, and an output column overwrites an input column of the same name.
- Empty input produces an empty result with the usual schema.

Each operator documents how it handles ties and null ids.
"""
