"""Operators that prepare a text corpus for training language models.

`documents` is any DataFrame with an integer `doc_id` identifier and a `text` column. Operators
select only the columns they need, so extra columns cannot cause name collisions. Nothing else in
`tripledger` depends on this package.
"""
