"""Purchasing operations on the buy list: conversion, routing, validation, grouping and totals."""
