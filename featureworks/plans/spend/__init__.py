"""Customer spend: linear regression of yearly spend on engagement features."""
