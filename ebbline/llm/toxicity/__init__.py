"""Toxicity scoring with weak supervision (Ratner et al., 2016).

`voters` defines cheap, noisy labeling functions based on lexicons and patterns. Some are predefined, and others are
mined from labelled texts by `lexicons`. `label_model` estimates their accuracies and correlations from the full
corpus. `classifier` trains a logistic regression on the posterior labels, so it also learns words that no labeling
function covers.
"""
