"""Text corpus preprocessing for language model training.

The operators take either documents (bigint ``doc_id`` and ``text``) or web pages (bigint
``page_id``, ``url`` and ``html``). Nothing else in the library depends on this package.
"""
