-- uses: named_pets
SELECT pet_id, pet_type_id, pet_breed_id FROM named_pets
