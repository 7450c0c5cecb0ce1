"""Fitted models of clicks, prices, invoicing, request volume and app behaviour."""
