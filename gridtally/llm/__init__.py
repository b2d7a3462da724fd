"""Operators that prepare text corpora for training language models.

Every operator takes and returns DataFrames and works on whole tables and
whole texts.  ``gridtally.llm.jobs`` holds the runnable jobs over a folder of
tables.
"""
