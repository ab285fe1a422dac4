"""Machine learning models trained on the warehouse's inputs.

Predictions are made on held-out rows and include the ground truth, so every result can also be
used to evaluate its model.
"""
