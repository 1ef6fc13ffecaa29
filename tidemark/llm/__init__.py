"""Operators that prepare text corpora for language-model training.

Each module is one operator over a documents, conversations or pages table. They share three helpers:
``storage`` (tables written between steps), ``words`` (names of words) and ``components`` (linked groups).
Texts are always processed whole, however long they are.
"""
