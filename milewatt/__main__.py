from milewatt.cli import main

main()
