"""Text corpus preprocessing for language model training.

Each module implements one operator over embeddings, conversations or a documents table (bigint
`doc_id`, string `text`). `queries` runs the operators on a directory of tables, and `kernels` holds
the array routines used by their tasks. Nothing else in the library depends on this subpackage.
"""
