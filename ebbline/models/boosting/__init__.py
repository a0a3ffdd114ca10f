"""Second-order gradient-boosted trees with log loss (Chen and Guestrin 2016), built from distributed histograms.

MLlib's `GBTClassifier` has no minimum child weight, leaf regularization, maximum leaf count or per-tree feature
subsampling, and limits depth to 30, so it cannot express the churn model or its search space.

- `binning` discretizes features into small bin indices, once.
- `routing` and `histograms` implement the per-block computation in each pass.
- `splits` and `growth` build trees from the aggregated histograms, one level per pass and many models at a time.
- `model` fits, scores and saves one model; `search` cross-validates many; `shapley` explains scores.
"""
