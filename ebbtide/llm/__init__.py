"""Jobs that prepare text for language model training. No other subpackage depends on them."""
