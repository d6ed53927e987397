"""Extract statements about drugs from publications, each traceable to its source sentence."""
