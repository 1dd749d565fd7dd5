"""Prepare language model training data from crawled pages and documents.

Each operator is a DataFrame transformation. Documents have an integer `doc_id` and `text`; pages have an
integer `page_id`, `url` and `html`. Nothing else in the library depends on this package.
"""
