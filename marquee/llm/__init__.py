"""Operators that prepare text corpora for training language models.

Every operator takes DataFrames and returns a DataFrame; `corpus_pipeline.py`
chains five of them. Texts are handled whole, whatever their length.
"""

from marquee.session import ship_by_value

ship_by_value(__name__)
