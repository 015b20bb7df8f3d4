"""Models trained on the store, to approximate its annotators or infer new information.

Supervised models train on older documents, predict on newer ones and log evaluation metrics.
"""
