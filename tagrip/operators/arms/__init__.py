"""Preprocessing, pairing, clustering, model fitting and scoring for recorded and predicted robot arm poses."""
