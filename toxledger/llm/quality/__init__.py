"""Document quality scoring by weighted rule votes, with accuracies learned from unlabeled data."""
