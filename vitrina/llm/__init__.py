"""Preparing text corpora for language-model training: scoring, cleaning, joining and encoding.

The operators take DataFrames and parameters and run their core work as Spark
stages; ``vitrina.llm.jobs`` holds one function of (spark, folder) per report.
"""
