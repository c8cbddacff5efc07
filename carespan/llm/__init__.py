"""Training-data operators over text, page and vector tables.

Each module holds one operator or a helper that several of them share;
``queries`` applies the operators to whole tables.  Nothing else in carespan
imports this subpackage.
"""
