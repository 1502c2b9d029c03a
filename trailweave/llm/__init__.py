"""Text corpus preparation for language-model training. The rest of the library does not use it.

A documents table has an integer ``doc_id`` column and a ``text`` column. All operators handle edge
cases the same way:

- Null text is treated as empty, and long text is never truncated.
- Rows with a null id are dropped, because results cannot reference them.
- Ids should be unique. Each duplicate row is counted as if it were a copy with a different id, and
  any decision made for an id applies to all of its rows.
- Extra columns are ignored regardless of name. Functions that return documents preserve them.
- Empty input produces an empty result with the usual schema.
"""
