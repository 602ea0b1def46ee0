"""Operations for preparing language-model training data.

Near-duplicate removal, toxicity and URL filtering, licence detection, language-model
scoring, source mixing, packing and exact vector search, each as a DataFrame operator.
``jobs`` applies them to the corpus tables.
"""
