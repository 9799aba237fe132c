"""Personalized catalog rankings and recommendations of products a customer has not purchased."""
