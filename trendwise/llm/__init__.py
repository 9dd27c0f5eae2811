"""Preparation of text corpora for language-model training, on Spark.

One module per operator; :mod:`trendwise.llm.queries` applies each of them to
whole tables with production parameters.
"""
