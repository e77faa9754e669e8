SELECT date, storable_profiles.* FROM new_users JOIN storable_profiles USING (uuid)
