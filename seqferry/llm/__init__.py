"""Preparing text corpora for language-model training: cleaning, de-duplication, mixing, packing.

Every operator takes and returns DataFrames and works on tables of any size.
`seqferry.llm.queries` binds the operators to a folder of corpus tables.
"""
