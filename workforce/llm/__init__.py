"""Operators that prepare text, vectors and conversations for training
language models. Each module holds one operator as ``DataFrame -> DataFrame``
functions; ``queries`` applies them to the tables of a data folder."""
