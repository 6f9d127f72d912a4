"""Jobs that turn a document collection into language-model training data.

Each module holds one operator that works on any DataFrame with the columns it
names; ``jobs`` applies them to the tables of a folder.
"""
