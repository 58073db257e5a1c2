"""Parallel training of thousands of price direction models.

A study needs one model per series and fold. Fitting them sequentially, each as a chain of Spark
jobs, is far too slow, so the learners here fit all models in the same jobs. A single model pooled
over all series uses MLlib, and `classifiers` allows any MLlib classifier to be fitted per group.
"""
